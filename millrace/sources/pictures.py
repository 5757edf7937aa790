"""Decode a folder of image files into rows of greyscale pixels."""

import shutil
from collections import defaultdict
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    nullif,
    parse_url,
    replace,
    sha2,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.batches import Batches, map_batches, to_arrow
from millrace.operators.frames import (
    get_shuffle_partitions,
    create_small_dataframe,
    repartition_small_scan,
    union_by_name,
    to_struct_type,
)
from millrace.sources.filesystem import SharedPath, resolve_executor_path
from millrace.sources.small_png import (
    MAX_FILE_BYTES,
    decompress_scanlines,
    unfilter_scanlines,
)
from millrace.sources.tables import SCHEMAS
from millrace.workspace import materialize, create_scratch_folder, session_settings

# ITU-R BT.601 luma coefficients, in the BGR channel order used by Spark's decoder.
LUMA_WEIGHTS = (0.114, 0.587, 0.299)

# Limit the files per scan, because Spark holds all of a scan's file statuses in one process.
_FILES_PER_SCAN = 100_000
_SMALL_FILES_PER_BATCH = 2000
# Per-file cost when Spark packs files into tasks. The 4 MB default would launch a task for every 32 small images.
_OPEN_COST_BYTES = 16_384
# Hadoop interprets these characters as part of a glob pattern or URI scheme.
_UNSAFE_PATH_PATTERN = r"[*?\[\]{}\\:\n]"


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return an ``image_files`` row per file under ``folder``, with null dimensions and pixels if decoding fails.

    The executors list the folder and decode small PNG files. All other files fall back to Spark's decoder, which
    skips empty files and names starting with a dot or underscore (such as a camera's ``_DSC0001.png``), and treats
    some names as glob patterns. Those files are copied to a staging folder under safe names before decoding.
    """
    uri = SharedPath(spark, folder).uri()
    files_df = list_files(spark, uri).repartition(get_shuffle_partitions(spark))
    schema = to_struct_type(SCHEMAS["image_files"])
    fast_path_df = materialize(
        map_batches(
            files_df, partial(_decode_small_pngs, uri, to_arrow_schema(schema)), schema
        )
    )
    fallback_df = fast_path_df.where(isnull("width")).select("file_path")
    spark_decoded_df = _decode_with_spark(
        uri, fallback_df.where(~col("file_path").rlike(_UNSAFE_PATH_PATTERN))
    )
    skipped_df = fallback_df.join(
        spark_decoded_df.hint("merge"), "file_path", "anti"
    ).withColumn("copy", sha2("file_path", 256))
    staging_dir = create_scratch_folder(spark, "pictures")

    def copy_to_staging(batches: Batches) -> Batches:
        (source_fs, source_root), (target_fs, target_root) = resolve_executor_path(
            uri
        ), resolve_executor_path(staging_dir)
        for batch in batches:
            for path, staged_name in zip(*batch.to_pydict().values()):
                with (
                    source_fs.open_input_stream(
                        f"{source_root}/{path}", compression=None
                    ) as input_stream,
                    target_fs.open_output_stream(
                        f"{target_root}/{staged_name}"
                    ) as output_stream,
                ):
                    shutil.copyfileobj(input_stream, output_stream)
            yield batch

    staged_df = materialize(map_batches(skipped_df, copy_to_staging, skipped_df.schema))
    recovered_df = _decode_with_spark(
        staging_dir, staged_df.select("copy")
    ).withColumnRenamed("file_path", "copy")
    return union_by_name(
        [
            fast_path_df.dropna(subset="width"),
            spark_decoded_df,
            staged_df.join(recovered_df, "copy", "left").drop("copy"),
        ]
    )


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Return the relative ``file_path`` of every file under ``uri``, listed breadth-first on the executors."""

    def list_children(batches: Batches) -> Batches:
        fs, root = resolve_executor_path(uri)
        for batch in batches:
            for parent in batch[0].to_pylist():
                entries = fs.get_file_info(FileSelector(f"{root}/{parent}"))
                paths = (
                    f"{parent}{entry.base_name}{'/' * (entry.type == FileType.Directory)}"
                    for entry in entries
                )
                yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

    folders_df = create_small_dataframe(spark, [("",)], "file_path string")
    level_dfs = []
    is_folder = col("file_path").endswith("/")
    while not folders_df.isEmpty():
        level_dfs.append(
            materialize(
                map_batches(
                    repartition_small_scan(folders_df),
                    list_children,
                    "file_path string",
                )
            )
        )
        folders_df = level_dfs[-1].where(is_folder)
    return union_by_name(level_dfs).where(~is_folder)


def _decode_small_pngs(uri: str, schema: pa.Schema, batches: Batches) -> Batches:
    """Yield one row per file, decoding small PNGs and leaving dimensions and pixels null for the rest."""
    fs, root = resolve_executor_path(uri)
    path_iter = (path for batch in batches for path in batch[0].to_pylist())
    while paths := list(islice(path_iter, _SMALL_FILES_PER_BATCH)):
        by_shape = defaultdict(dict)
        for path in paths:
            with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                shape, scanlines = decompress_scanlines(
                    stream.read(MAX_FILE_BYTES)
                ) or (None, None)
            by_shape[shape][path] = scanlines
        if undecoded := by_shape.pop(None, None):
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path} for path in undecoded], schema
            )
        for (height, width, channels), images in by_shape.items():
            colours = unfilter_scanlines(
                list(images.values()), height, width, channels
            ).reshape(-1, channels)
            pixels = to_arrow(
                _compute_luma(colours[:, 2::-1]).reshape(len(images), -1),
                schema.field("pixels").type,
            )
            yield pa.record_batch(
                [list(images), [width] * len(images), [height] * len(images), pixels],
                schema=schema,
            )


def _decode_with_spark(folder: str, names: DataFrame) -> DataFrame:
    """Decode the named files with Spark's image data source in batched scans. Files that Spark skips are omitted."""
    spark = names.sparkSession
    settings = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        ),
    }
    name_iter = names.toLocalIterator()
    decoded_dfs = [create_small_dataframe(spark, [], SCHEMAS["image_files"])]
    with session_settings(spark, settings):
        while paths := [
            f"{folder}/{name}" for (name,) in islice(name_iter, _FILES_PER_SCAN)
        ]:
            decoded_dfs.append(materialize(_scan(spark, folder, paths)))
    return union_by_name(decoded_dfs)


def _scan(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    root = SharedPath(spark, folder).path_part()
    # Send one string and split it in the JVM; passing a list would take one Py4J call per path.
    jvm_paths = spark._jvm.java.util.regex.Pattern.compile("\n").split("\n".join(paths))
    decoded_df = DataFrame(
        spark._jsparkSession.read().format("image").load(jvm_paths), spark
    ).select("image.*")
    # Plus signs in the origin URL are literal. Escape them, since url_decode assumes form encoding.
    path = url_decode(replace(parse_url("origin", lit("PATH")), lit("+"), lit("%2B")))
    dimensions = (
        nullif(col(name), lit(-1)) for name in ("width", "height", "nChannels")
    )
    relative_path = substr(path, lit(len(root) + 2))
    return map_batches(
        decoded_df.select(relative_path, *dimensions, "data"),
        _batches_to_greyscale,
        SCHEMAS["image_files"],
    )


def _compute_luma(colours: np.ndarray) -> np.ndarray:
    """Compute the luma of each row, where a row is one greyscale, BGR or BGRA pixel."""
    luma = (
        colours[:, 0]
        if colours.shape[1] == 1
        else np.rint(np.ascontiguousarray(colours[:, :3]) @ LUMA_WEIGHTS)
    )
    return luma.astype(np.int16)


def _batches_to_greyscale(batches: Batches) -> Batches:
    def to_greyscale(channels: int | None, data: bytes) -> np.ndarray | None:
        return (
            None
            if channels is None
            else _compute_luma(np.frombuffer(data, np.uint8).reshape(-1, channels))
        )

    for batch in batches:
        *metadata_columns, channels, data = batch.columns
        pixels = pa.array(
            list(map(to_greyscale, channels.to_pylist(), data.to_pylist())),
            pa.list_(pa.int16()),
        )
        yield pa.record_batch(
            [*metadata_columns, pixels],
            names=["file_path", "width", "height", "pixels"],
        )
