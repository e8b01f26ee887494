"""The image store: file listing, decoding and per-image statistics.

The store is a table ``path, modified_at, length, content``.  Listing reads only ``path`` and ``length`` (the scan prunes
``content``).  One Arrow-batched pass over the contents decodes plain PNG files, which is how the store keeps its images, and
reduces each image to a handful of numbers; pixels leave it only when asked for.  JPEG files and rare kinds of PNG are written
as files to the shared work folder, where Spark's image source reads them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import images as im
from pricelens.session import checkpoint_dir, new_run_id, ship_package, work_dir

JPEG_SIGNATURE = b"\xff\xd8\xff"
IMAGE_SIGNATURES = (im.PNG_SIGNATURE, JPEG_SIGNATURE)  # how PNG and JPEG files begin
NAME_CHARS = 200  # of an encoded path, in one file or folder name
FILES_PER_TASK = 4096  # Spark would read some 32 small files in each task

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")

STAT_FIELDS = [
    "bright", "contrast", "mean_r", "mean_g", "mean_b", "std_r", "std_g", "std_b",
    "ratio_r", "ratio_g", "ratio_b", "sat", "edges", "complexity",
]

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)
PIXELS_SCHEMA = T.StructType(DECODED_SCHEMA.fields + [T.StructField("pixels", T.BinaryType())])
STATS_SCHEMA = T.StructType(
    DECODED_SCHEMA.fields
    + [T.StructField(n, T.DoubleType()) for n in STAT_FIELDS]
    + [T.StructField("red_dominant", T.IntegerType())]
)

# Rows per output batch of the pixel pass; a decoded image can be ~100x its file.
PIXEL_BATCH_ROWS = 64


def list_assets(files: DataFrame) -> DataFrame:
    """Image files of the store: path, split, file_name, stem, stem_id, ext, length.

    Kept: names ending in .jpg, .jpeg or .png in any case.  ``stem`` ends at the
    last dot; ``stem_id`` is the stem read as a whole number when it is only
    ASCII digits and fits in 64 bits (leading zeros allowed).
    """
    base = files.select("path", "length")
    name = F.substring_index(F.col("path"), "/", -1)
    ext = F.lower(F.regexp_extract(name, r"\.([^./]*)$", 1))
    stem = F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)
    return (
        base.withColumn("file_name", name)
        .withColumn("ext", ext)
        .where(is_listed(F.col("path")))
        .withColumn("stem", stem)
        .withColumn("split", F.regexp_extract(F.col("path"), r"/images/([^/]+)/", 1))
        .withColumn("stem_id", F.when(F.col("stem").rlike("^[0-9]+$"), F.col("stem").try_cast("bigint")))
        .select("path", "split", "file_name", "stem", "stem_id", "ext", "length")
    )


def is_listed(path) -> "F.Column":
    """The listing rule on a path column: an image extension, any case."""
    return F.substring_index(path, "/", -1).rlike(r"(?i)\.(jpg|jpeg|png)$")


def file_name(path: str) -> str:
    """A relative file name that holds the whole ``path`` and that Spark doesn't skip, as it does with names like ``_x``."""
    code = base64.urlsafe_b64encode(path.encode()).decode()
    return "/".join("i" + code[i : i + NAME_CHARS] for i in range(0, len(code), NAME_CHARS))


def path_of(origin: str, folder: str) -> str:
    """The path that ``file_name`` put into a file below ``folder``."""
    code = "".join(part[1:] for part in origin.rsplit(f"/{folder}/", 1)[1].split("/"))
    return base64.urlsafe_b64decode(code).decode()


def is_plain(content: F.Column) -> F.Column:
    """Whether the pass over the contents can tell what a file holds: a plain PNG image or none."""
    is_png = F.substring(content, 1, 8) == F.lit(im.PNG_SIGNATURE)
    is_jpeg = F.substring(content, 1, 3) == F.lit(JPEG_SIGNATURE)
    kinds = [F.lit(kind) for kind in im.PLAIN_PNG]
    return F.coalesce(F.when(is_png, F.substring(content, 25, 5).isin(*kinds)).otherwise(~is_jpeg), F.lit(True))


def pictures(files: DataFrame) -> tuple[DataFrame, str] | None:
    """The ``files`` as rows of Spark's image source, and the name of the folder they were written to; None without files.

    A file that can't be decoded has a width of -1.
    """
    from pyarrow import fs

    spark = files.sparkSession
    name = new_run_id("pictures")
    folder = work_dir(spark, name)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                target = f"{root}/{file_name(path)}"
                system.create_dir(target.rsplit("/", 1)[0])
                with system.open_output_stream(target) as out:
                    out.write(content)
            yield pd.DataFrame({"n": [len(batch)]})

    count = files.mapInPandas(store, "n long").agg(F.sum("n")).first()[0]
    if not count:
        return None
    images = spark.read.format("image").option("recursiveFileLookup", True).load(folder).select("image.*")
    tasks = max(spark.sparkContext.defaultParallelism, count // FILES_PER_TASK)
    return images.coalesce(tasks), name


def described(files: DataFrame, describe, schema: T.StructType | str, batch_rows: int = 1024, png=im.png) -> DataFrame:
    """``path``, ``is_valid`` and what ``describe`` makes of each image's RGB pixels, a dict; one row per listed file.

    ``png`` reads a plain PNG file; ``im.png_outline`` does where only the size matters.
    """
    ship_package(files.sparkSession)
    kind = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def described_rows(batches: Iterator[pd.DataFrame], image) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), batch_rows):
                rows = []
                for r in batch.iloc[first : first + batch_rows].itertuples(index=False):
                    path, pixels = image(r)
                    rows.append({"path": path, "is_valid": pixels is not None} | ({} if pixels is None else describe(pixels)))
                frame = pd.DataFrame(rows, columns=kind.fieldNames()).astype(object)
                yield frame.where(frame.notna(), None)

    def stored(r) -> tuple[str, np.ndarray | None]:
        is_png = r.content is not None and r.content[:8] == im.PNG_SIGNATURE and r.content[24:29] in im.PLAIN_PNG
        return r.path, png(r.content) if is_png else None

    contents = files.select("path", "content").where(is_listed(F.col("path")))
    plain = is_plain(F.col("content"))
    rows = contents.where(plain).mapInPandas(lambda batches: described_rows(batches, stored), kind)
    others = pictures(contents.where(~plain))
    if others is None:
        return rows
    images, folder = others

    def read(r) -> tuple[str, np.ndarray | None]:
        return path_of(r.origin, folder), im.rgb(r.data, r.height, r.width, r.nChannels) if r.width > 0 else None

    return rows.union(images.mapInPandas(lambda batches: described_rows(batches, read), kind))


def decode(files: DataFrame, with_pixels: bool = False, with_stats: bool = False) -> DataFrame:
    """Size of each listed file's image, with its pixels or statistics; corrupt, empty and other files are flagged invalid.

    Statistics are kept in the checkpoint folder, so that no image is decoded twice.
    """

    def describe(pixels: np.ndarray) -> dict:
        row = {"height": pixels.shape[0], "width": pixels.shape[1]}
        if with_pixels:
            row["pixels"] = pixels.tobytes()
        if with_stats:
            row |= im.color_stats(im.resize(pixels, 64))
        return row

    if with_pixels:
        return described(files, describe, PIXELS_SCHEMA, PIXEL_BATCH_ROWS)
    checkpoint_dir(files.sparkSession)
    if with_stats:
        return described(files, describe, STATS_SCHEMA).checkpoint()
    return described(files, describe, DECODED_SCHEMA, png=im.png_outline).checkpoint()
