"""Tests that modules are pickled by value, so executors do not need the package installed."""

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import gripelens

EXECUTOR_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["gripelens"] = None
pickle.load(sys.stdin.buffer)
"""


def test_all_modules_unpickle_without_package_installed(tmp_path):
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(gripelens.__path__, "gripelens.")
        if not (module_info.ispkg or module_info.name.endswith("__main__"))
    ]
    payload = cloudpickle.dumps(modules)
    subprocess.run(
        [sys.executable, "-c", EXECUTOR_WITHOUT_PACKAGE_SCRIPT],
        input=payload,
        cwd=tmp_path,
        check=True,
    )
