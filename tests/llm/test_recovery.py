"""Test that tasks recomputed after shuffle output loss are consistent with the remaining task output."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.texts import edge_case_rows, read
from tests.usage import measured
from wardline.llm.language_model import score_documents
from wardline.llm.line_dedup import dedup_lines
from wardline.llm.packing import pack_documents
from wardline.llm.queries import tokenizer_file
from wardline.llm.tally import BLOCK_BYTES_SETTING, FAN_OUT_SETTING


def simulate_shuffle_output_loss(spark: SparkSession) -> None:
    """Unregister the shuffle output of every second map task to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().iterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index in range(0, len(shuffle._2().mapStatuses()), 2):
            shuffle._2().removeMapOutput(map_index, shuffle_server_id)
    tracker.incrementEpoch()


def scored(docs: DataFrame) -> DataFrame:
    return score_documents(docs, train_on=lit(True))


def packed(docs: DataFrame) -> DataFrame:
    return pack_documents(docs, tokenizer_file())


@pytest.mark.parametrize("operator", [dedup_lines, scored, packed])
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, corpus, configure, data_dir, operator
):
    configure(
        {
            BLOCK_BYTES_SETTING: 50_000,
            FAN_OUT_SETTING: 4,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    docs = read(str(data_dir / "sf0.001"), "documents")
    result_df = operator(
        corpus([*zip(docs.doc_id, docs.text, strict=True), *edge_case_rows()])
    )
    expected = sorted(result_df.collect(), key=repr)
    simulate_shuffle_output_loss(spark)
    with measured(spark) as metrics:
        assert sorted(result_df.collect(), key=repr) == expected
    assert metrics["rows shuffled"] > 0
