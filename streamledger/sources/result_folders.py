"""Read and write result folders laid out as ``ROOT/JOB/counts-MS/``."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)

from streamledger.functions.times import floor_div
from streamledger.operators.result_files import (
    SUCCESS_MARKER,
    FOLDER_PREFIX,
    parse_result_paths,
)
from streamledger.plans.folds import total
from streamledger.plans.probes import EVERY_KEY
from streamledger.plans.running import with_running_aggregates
from streamledger.sources.files import HadoopFileSystem, new_staging_path

DAY_MS = 86_400_000


def write_result_folder(lines: DataFrame, job_folder: str, batch_ms: int) -> None:
    """Atomically write ``line_text`` to the result folder for one batch time."""
    staging_path = new_staging_path(job_folder)
    lines.select("line_text").write.text(staging_path)
    target_path = result_folder(job_folder, batch_ms)
    if not HadoopFileSystem(lines.sparkSession, job_folder).publish(
        staging_path, target_path
    ):
        raise FileExistsError(target_path)


def write_result_folders(
    lines: DataFrame, job_folder: str, *, revise: bool = False
) -> None:
    """Write ``line_text`` to one result folder per ``batch_ms``.

    A single Spark job stages all folders, which are then marked successful and renamed. Existing
    folders are skipped or, with ``revise``, archived under ``_superseded/`` and replaced.
    In both modes, an interrupted run is safe to retry.
    """
    fs = HadoopFileSystem(lines.sparkSession, job_folder)
    staging_root = new_staging_path(job_folder)
    # Rebalance so that a small window produces one file and a large one is split across tasks.
    rebalanced = lines.select("line_text", "batch_ms").hint("rebalance", "batch_ms")
    with_day = rebalanced.withColumn("day", floor_div(col("batch_ms"), DAY_MS))
    with_day.write.partitionBy("day", "batch_ms").text(staging_root)
    archive_path = f"{job_folder}/_superseded/{staging_root.rpartition('/')[2]}"

    def publish_batch(staging_path: str) -> None:
        batch_ms = staging_path.rpartition("=")[2]
        target_path = result_folder(job_folder, batch_ms)
        fs.write_text(f"{staging_path}/{SUCCESS_MARKER}", "")
        if not fs.publish(staging_path, target_path) and revise:
            fs.publish(target_path, result_folder(archive_path, batch_ms))
            fs.publish(staging_path, target_path)

    # Publish one day at a time so that a long backfill never lists all of its folders at once.
    with ThreadPoolExecutor() as pool:
        for day_path in fs.matching(f"{staging_root}/day=*"):
            list(pool.map(publish_batch, fs.matching(f"{day_path}/batch_ms=*")))


def read_job_lines(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read ``batch_ms`` and ``line_text`` from the folders this module wrote for one job."""
    folder_glob = result_folder(job_folder, "*")
    paths = (
        [folder_glob]
        if HadoopFileSystem(spark, job_folder).matches_any(folder_glob)
        else []
    )
    pattern = rf"/{FOLDER_PREFIX}(-?\d+)/[^/]+\z"
    batch_ms = regexp_extract("_metadata.file_path", pattern, 1).cast("long")
    return spark.read.text(paths).select(
        batch_ms.alias("batch_ms"), col("value").alias("line_text")
    )


def result_folder(job_folder: str, batch_ms: int | str) -> str:
    return f"{job_folder}/{FOLDER_PREFIX}{batch_ms}"


def read_result_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all jobs' result lines under ``root``, in the schema of ``parse_result_paths``.

    Spark's readers skip ``_SUCCESS`` files and empty folders, so these are added from a
    directory listing as rows with line number 0 and null text.
    """
    fs = HadoopFileSystem(spark, root)
    root = fs.qualified(root)
    folder_glob = f"{root}/*/{FOLDER_PREFIX}*"
    listed_paths = [f"{folder}/" for folder in fs.matching(folder_glob)]
    listed_paths += fs.matching(f"{folder_glob}/{SUCCESS_MARKER}")
    lines = spark.createDataFrame(
        [(path, 0, None) for path in listed_paths],
        "file_path string, line_no int, line_text string",
    )
    if fs.matches_any(f"{folder_glob}/[^_.]*"):
        lines = lines.unionByName(_read_numbered_lines(spark, folder_glob))
    return parse_result_paths(lines, root)


def _read_numbered_lines(spark: SparkSession, folder_glob: str) -> DataFrame:
    """Read lines with their per-file line numbers, even when a file is split across tasks."""
    encoded_path = replace("_metadata.file_path", lit("+"), lit("%2B"))
    lines = spark.read.text(folder_glob, recursiveFileLookup=True).select(
        url_decode(encoded_path).alias("file_path"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered = with_running_aggregates(
        lines,
        ["file_path"],
        "piece",
        {"line_no": total(lit(1))},
        ties=["read_order"],
        inclusive=True,
        blocks=[0],
        hot=EVERY_KEY,
    )
    return numbered.select("file_path", col("line_no").cast("int"), "line_text")
