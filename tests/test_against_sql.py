"""Compare every job that has a SQL equivalent with the result of running that SQL in DuckDB."""

from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

import pytest

from tests.support.compare import (
    assert_schema_and_unique_key,
    assert_matches_sql,
    read_library_sql,
)

DEFAULT_TABLES = "dirty1,sf0.001"
STATEMENTS = sorted(
    (path.parent.parent.name, path.stem)
    for path in files("stageflow").glob("*/sql/*.sql")
)


def find_job_for_sql(package: str, name: str):
    module_names = (
        module.name
        for module in iter_modules(import_module(f"stageflow.{package}").__path__)
    )
    modules = (
        import_module(f"stageflow.{package}.{module_name}")
        for module_name in module_names
    )
    return next(
        getattr(module, f"run_{name}")
        for module in modules
        if hasattr(module, f"run_{name}")
    )


@pytest.mark.parametrize(("package", "name"), STATEMENTS)
def test_job_matches_reference_sql(spark, data, package, name):
    result_df = assert_schema_and_unique_key(
        name, find_job_for_sql(package, name)(spark, data.folder)
    )
    assert_matches_sql(result_df, data, read_library_sql(package, name))
