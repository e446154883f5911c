import pytest

from riskframe.sources.folders import Folder
from tests.helpers import get_bytes_read


def test_tasks_concatenate_part_files_in_order_without_overwriting(spark, tmp_path):
    parts = {
        tmp_path / f"part {index}": bytes([index]) * size
        for index, size in enumerate([7, 3 * 2**20, 0, 5])
    }
    for path, content in parts.items():
        path.write_bytes(content)
    folder = Folder(spark, f"file://{tmp_path}/new folder")
    bytes_read_before = get_bytes_read(spark)
    folder.write_joined("whole", list(map(str, parts)))
    assert get_bytes_read(spark) - bytes_read_before < 2**20
    with pytest.raises(FileExistsError):
        folder.write_joined("whole", [])
    assert (tmp_path / "new folder/whole").read_bytes() == b"".join(parts.values())
