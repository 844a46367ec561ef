"""Tests for the temporary directory used when a session has no checkpoint directory configured."""

import os
import subprocess
import sys
from pathlib import Path

SCRATCH_DIR_SCRIPT = """
from pathlib import Path
from gripelens.sources.scratch import _folder_of_this_process
made = Path(_folder_of_this_process())
(made / "checkpoint").write_text("rows")
print(made)
"""


def test_process_removes_only_its_own_scratch_dir_on_exit(tmp_path):
    other_run_dir = tmp_path / "gripelens-of-another-run"
    other_run_dir.mkdir()
    scratch_path = subprocess.check_output(
        [sys.executable, "-c", SCRATCH_DIR_SCRIPT],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"TMPDIR": str(tmp_path)},
        text=True,
    )
    assert Path(scratch_path.strip()).parent == tmp_path
    assert list(tmp_path.iterdir()) == [other_run_dir]
