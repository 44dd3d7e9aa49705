"""Chat template that serializes a conversation as consecutive ``[INST]role[/INST]text</s>`` turns.

The three markers are special tokens. A literal marker in a role or text is escaped by inserting a
backslash after its first character, and existing backslashes are doubled. The serialized form
therefore contains only the template's own markers and can be parsed back losslessly.
"""

import re

MARKERS = OPEN, SAY, CLOSE = "[INST]", "[/INST]", "</s>"

_TO_ESCAPE = re.compile("|".join(map(re.escape, ["\\", *MARKERS])))
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape template markers and backslashes in ``text``."""
    return _TO_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return _ESCAPE.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    turns = (
        turn.removeprefix(OPEN).partition(SAY) for turn in formatted.split(CLOSE)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]
