"""Replay stored rows through a streaming job for backfills or recovery testing.

Rows are delivered to the job's input directory in groups called waves. After each wave, the job
processes all available data and stops, so every subsequent wave restarts it from its checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from paystrata.functions import draws
from paystrata.session import map_concurrently
from paystrata.sources import files
from paystrata.sources.delivery import unpack_archive
from paystrata.sources.feeds import Feed, Layer
from paystrata.sources.parquet import COMPRESSION_OPTIONS
from paystrata.streaming.job import StreamJob
from paystrata.streaming.layers import BronzeStream

WAVES = 3


def replay_rows(
    job: StreamJob,
    tables: Sequence[DataFrame],
    num_waves: int = WAVES,
    wave_expr: Column | None = None,
) -> DataFrame:
    """Stream one raw table for each of the job's feeds, and return the job's result.

    ``wave_expr`` gives each row's zero-based wave index. By default it is pseudorandom, so
    duplicates, parent records and dates all arrive out of order.
    """
    spark = job.spark
    folder = files.create_scratch_folder(spark, "replay")
    wave_expr = (
        draws.random_int(0, "wave", col("row_no"), num_waves)
        if wave_expr is None
        else wave_expr
    )

    def stage_feed(source: tuple[Feed, DataFrame]) -> None:
        feed, df = source
        writer = (
            df.withColumn("wave", wave_expr)
            .write.options(**COMPRESSION_OPTIONS)
            .partitionBy("wave")
        )
        writer.parquet(f"{folder}/staged/{feed.name}")
        files.make_folder(spark, f"{folder}/inbox/{feed.name}")

    map_concurrently(spark, stage_feed, zip(job.feeds, tables, strict=True))
    for wave_index in range(num_waves):
        for feed in job.feeds:
            staged_path = f"{folder}/staged/{feed.name}/wave={wave_index}"
            if files.exists(spark, staged_path):
                files.move(
                    spark, staged_path, f"{folder}/inbox/{feed.name}/{wave_index}"
                )
        job.start(f"{folder}/inbox").awaitTermination()
    return job.result()


def replay_archive(job: BronzeStream, lines: DataFrame) -> Layer:
    """Stream an archive's CSV files in two waves of whole files, and return the Bronze tables."""
    input_dir = files.create_scratch_folder(job.spark, "replay")
    in_first_wave = draws.random_uniform(0, "wave", col("file_name")) < 0.5
    for wave_name, condition in (("early", in_first_wave), ("late", ~in_first_wave)):
        queries = job.start(
            unpack_archive(lines.filter(condition), input_dir, wave_name)
        )
        map_concurrently(job.spark, lambda query: query.awaitTermination(), queries)
    return job.result()
