"""Tests for the row numbering, prefiltering and intermediate storage helpers used by the corpus operators."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, transform, when, xxhash64

from candlemill.llm.frames import Workspace, prefilter_by_keys
from candlemill.runtime import get_shared_folder
from tests.compare import collect_rows


def test_row_numbering_distributes_skewed_group_across_tasks(spark, cluster_like):
    df = spark.range(9000).withColumn("group", when(col("id") < 8000, 0).otherwise(2))
    with Workspace(spark) as workspace:
        numbered_df = workspace.numbered(df, ["id"], "group")
        assert collect_rows(numbered_df, "id", "number") == [
            (i, i % 8000) for i in range(9000)
        ]
        assert (
            numbered_df.groupBy("_metadata.file_name")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 2000
        )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(200_000), spark.range(0, 200_000, 10), "id"
        ).collect()
    }
    assert set(range(0, 200_000, 10)) <= candidate_ids
    assert len(candidate_ids) < 20_200


def test_large_task_output_is_written_in_small_row_groups(spark):
    noise_col = transform(sequence(lit(1), lit(100)), lambda i: xxhash64("id", i))
    with Workspace(spark) as workspace:
        (uri,) = workspace.store(
            spark.range(0, 30_000, 1, 1).select(noise_col.alias("noise"))
        ).inputFiles()
        metadata = pq.read_metadata(urlparse(uri).path)
    assert metadata.num_rows == 30_000
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 10 << 20
    )


def test_workspace_deletes_only_temporary_files_on_error(spark):
    original_conf = dict(spark.conf.getAll)
    with pytest.raises(InterruptedError), Workspace(spark) as workspace:
        temp_file, retained_file = (
            write(spark.range(3)).inputFiles()[0]
            for write in (workspace.store, workspace.keep)
        )
        raise InterruptedError
    shared_dir, temp_file, retained_file = (
        Path(urlparse(uri).path)
        for uri in (get_shared_folder(spark), temp_file, retained_file)
    )
    assert temp_file.is_relative_to(shared_dir) and not temp_file.exists()
    assert retained_file.is_relative_to(shared_dir) and retained_file.exists()
    assert dict(spark.conf.getAll) == original_conf
