from pathlib import Path

import pytest

from facetry.sources import files


@pytest.mark.parametrize("with_concat", [False, True])
def test_part_files_are_concatenated_in_partition_order(
    spark, tmp_path, monkeypatch, with_concat
):
    original_locate = files._locate

    def locate_without_checksums(*args):
        fs, hadoop_path = original_locate(*args)
        return fs.getRawFileSystem(), hadoop_path

    if with_concat:
        monkeypatch.setattr(files, "_locate", locate_without_checksums)
    staging = files.ManagedFolder(spark, str(tmp_path), "_staging")
    parts_dir = Path(staging.path, "lines")
    target = tmp_path / "joined.txt"
    parts_dir.mkdir()
    for partition_id, text in [(100_000, "c"), (99_999, "bé"), (7, ""), (0, "a")]:
        (parts_dir / f"part-{partition_id:05}-x.txt").write_bytes(text.encode())
    staging.concatenate(
        "lines", files.list_part_files(spark, str(parts_dir)), str(target)
    )
    assert target.read_bytes() == "abéc".encode()
