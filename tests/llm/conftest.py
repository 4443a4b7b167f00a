from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.llm.tally import BLOCK_BYTES_SETTING, FAN_OUT_SETTING

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "key block content digest salt partition original score words line hash row signature trained loss".split()


@pytest.fixture
def table(spark) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory for multi-partition DataFrames with extra columns that collide with internal column names."""

    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        data = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        )
        return (
            spark.createDataFrame(data)
            .repartition(3)
            .withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("extra")))
        )

    return create_df


@pytest.fixture
def corpus(table) -> Callable[[Iterable[tuple]], DataFrame]:
    return lambda rows: table("doc_id long, text string", rows)


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def tiny_blocks(configure) -> None:
    """Lower the block size and fan-out so that a small corpus exercises the multi-block, multi-hop code paths."""
    configure({BLOCK_BYTES_SETTING: 2000, FAN_OUT_SETTING: 6})
