"""Tests for shipping the package source to Python workers."""

import zipfile

from starloom.llm.workers import ship_package


def test_ship_package_is_idempotent(spark):
    def find_source_archives(_):
        import sys

        return [path for path in sys.path if path.endswith("starloom-source.zip")]

    ship_package(spark)
    ship_package(spark)
    (archive,) = set(
        spark.sparkContext.parallelize([0], 1).flatMap(find_source_archives).collect()
    )
    assert "starloom/llm/packing.py" in zipfile.ZipFile(archive).namelist()
