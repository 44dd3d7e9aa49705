"""The example release's config and data documents, with a helper for overriding values."""

import copy
from pathlib import Path

import yaml

EXAMPLES = Path(__file__).parents[1] / "examples"
CONFIG = yaml.safe_load((EXAMPLES / "config.yaml").read_text())
DATA = yaml.safe_load((EXAMPLES / "data.yaml").read_text())

ABSENT = object()


def example_with_override(path, value):
    """The example documents with the value at a path such as ``config/views/0/id`` changed."""
    documents = copy.deepcopy({"config": CONFIG, "data": DATA})
    *parent_keys, leaf_key = [
        int(key) if key.isdigit() else key for key in path.split("/")
    ]
    container = documents
    for key in parent_keys:
        container = container[key]
    if value is ABSENT:
        del container[leaf_key]
    elif leaf_key == "+":
        container.append(value)
    else:
        container[leaf_key] = value
    return documents["config"], documents["data"]
