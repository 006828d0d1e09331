"""Image catalog and pixel jobs over the image-file table.

Catalog queries (names, counts, duplicates) are Spark expressions and never
read ``content``.  Pixel jobs run one fused ``mapInArrow`` stage per query:
encoded files are dealt to all tasks once, since a table may be one large row
group, and each Arrow batch is decoded, measured, cropped, resized or turned
into tensors in NumPy, so the cost grows linearly with the number of files.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrlens import spec
from attrlens.functions import imaging, paths, png

log = logging.getLogger(__name__)

IMAGE_TYPE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])
_ARROW_IMAGE = pa.struct([("height", pa.int32()), ("width", pa.int32()), ("channels", pa.int32()),
                          ("data", pa.binary())])


def catalog(files: DataFrame) -> DataFrame:
    """Usable image files (non-empty, '*.png' in any case, subfolders included) with name parts."""
    name = paths.basename(F.col("path"))
    usable = files.where((F.col("length") > 0) & paths.is_png_name(name))
    extra = [c for c in ("content",) if c in files.columns]
    return usable.select(
        "path", "lot", name.alias("filename"), paths.strip_suffix(name).alias("image_id"),
        paths.extension(name).alias("ext"), "length", "modified_at", *extra,
    )


def lot_catalog(files: DataFrame) -> DataFrame:
    """Per lot: files, usable images, empty files, bytes and latest modification."""
    usable = (F.col("length") > 0) & paths.is_png_name(paths.basename(F.col("path")))
    return files.groupBy("lot").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(usable).alias("n_images"),
        F.count_if(F.col("length") == 0).alias("n_empty"),
        F.sum("length").cast("long").alias("bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def union_lots(files: DataFrame, folders: DataFrame) -> DataFrame:
    """PNG files that lie directly in the listed ``folders`` (folder_no, lot), duplicates kept.

    Names each folder that holds no file at all in a warning and goes on.
    """
    missing = folders.join(files.select("lot").distinct(), "lot", "left_anti").orderBy("folder_no")
    for row in missing.toLocalIterator():
        log.warning("skipping missing folder %s", row["lot"])
    name = paths.basename(F.col("path"))
    direct = files.where(paths.is_png_name(name) & (F.col("path") == F.concat(F.lit("data/"), "lot", F.lit("/"), name)))
    return direct.join(folders, "lot").select("folder_no", "lot", "path", name.alias("filename"), "length")


def dedup_by_stem(images: DataFrame) -> DataFrame:
    """One row per case-sensitive stem: the smallest path kept, others counted."""
    return images.groupBy("image_id").agg(
        F.min(F.struct("path", "lot")).alias("k"), (F.count(F.lit(1)) - 1).alias("n_duplicates")
    ).select("image_id", F.col("k.path").alias("kept_path"), F.col("k.lot").alias("lot"), "n_duplicates")


def duplicate_content(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with identical bytes.

    Files are grouped by (length, SHA-256 of content), so the shuffle carries
    32-byte digests instead of file contents.
    """
    keyed = files.where(F.col("length") > 0).select(
        "path", "lot", "length", F.sha2(F.col("content"), 256).alias("digest")
    )
    groups = keyed.groupBy("length", "digest").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("lot").alias("n_lots"),
    )
    return groups.where(F.col("n_files") >= 2).select("first_path", "length", "n_files", "n_lots")


def approx_distinct_stems(images: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stems per lot (about 1% relative error)."""
    return images.groupBy("lot").agg(F.approx_count_distinct("image_id", rsd).alias("n_stems"))


# ---------------------------------------------------------------- pixel stage

# Bytes of decoded pixels and of tensors that one output batch holds, each.
BATCH_RASTER_BYTES = 16 << 20
TENSOR_BYTES = 4 * 3 * spec.TARGET_SIZE * spec.TARGET_SIZE


def spread(df: DataFrame, key: str = "path") -> DataFrame:
    """Deals rows by ``key`` to the session's shuffle partitions before a Python stage.

    Pixel work costs milliseconds per file, far more than moving the encoded
    file, and a table may be one large Parquet row group.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def bounded(batches, limit: int = BATCH_RASTER_BYTES, least: int = 0):
    """Cuts Arrow batches so that the decoded rasters of each stay under ``limit`` bytes, or are one image.

    Each image counts as ``least`` bytes at least: what is made of a small image may be larger than it.
    """
    for batch in batches:
        start = size = 0
        for i, content in enumerate(batch.column("content")):
            more = max(png.raster_bytes(content.as_py()), least)
            if i > start and size + more > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += more
        yield batch.slice(start)


def _image_value(h: int, w: int, rgb: np.ndarray | bytes):
    data = rgb if isinstance(rgb, bytes) else np.ascontiguousarray(rgb).tobytes()
    return {"height": h, "width": w, "channels": 3, "data": data}


def _raster(decoded):
    h, w, data = decoded
    return np.frombuffer(data, dtype=np.uint8).reshape(h, w, 3)


def _process(mode: str, threshold: int, size: int, batches, norm=None):
    for batch in bounded(batches, least=TENSOR_BYTES):
        contents = batch.column("content").to_pylist()
        keys = batch.drop_columns(["content"])
        if mode == "box":
            boxes = []
            for c in contents:
                d = png.try_decode(c)
                boxes.append(imaging.foreground_box(_raster(d), threshold) if d else None)
            arrays = [pa.array([b[i] if b else None for b in boxes], pa.int32()) for i in range(4)]
            yield _append(keys, ["x0", "y0", "x1", "y1"], arrays)
        elif mode == "tensor":
            keep, feats = [], []
            for c in contents:
                d = png.try_decode(c)
                keep.append(d is not None)
                if d is not None:
                    img = imaging.resize(imaging.crop_to_foreground(_raster(d), threshold), size)
                    feats.append(imaging.to_tensor(img, *(norm or (None, None))))
            kept = keys.filter(pa.array(keep, pa.bool_()))
            flat = np.concatenate(feats) if feats else np.zeros(0, np.float32)
            offsets = np.arange(len(feats) + 1, dtype=np.int32) * (3 * size * size)
            features = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.float32()))
            yield _append(kept, ["features"], [features])
        else:
            images = []
            for c in contents:
                d = png.try_decode(c)
                if d is None:
                    images.append(None)
                    continue
                if mode == "decode":
                    images.append(_image_value(*d))
                    continue
                img = _raster(d)
                if mode in ("crop", "segment", "compact"):
                    img = imaging.crop_to_foreground(img, threshold)
                if mode in ("resize", "segment") or (mode == "compact" and img.size > 3 * size * size):
                    img = imaging.resize(img, size)
                images.append(_image_value(img.shape[0], img.shape[1], img))
            yield _append(keys, ["image"], [pa.array(images, _ARROW_IMAGE)])


def _append(keys: pa.RecordBatch, names: list[str], arrays: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(keys.columns) + arrays, names=list(keys.schema.names) + names)


def _health(threshold: int, batches):
    for batch in batches:
        cols = batch.to_pydict()
        status, heights, widths = [], [], []
        for path, length, content in zip(cols["path"], cols["length"], cols["content"]):
            h = w = None
            if not path.rsplit("/", 1)[-1].lower().endswith(".png"):
                s = "not_png"
            elif not length:
                s = "empty"
            else:
                d = png.try_decode(content)
                if d is None:
                    s = "undecodable"
                else:
                    h, w = d[0], d[1]
                    s = "ok" if imaging.foreground_box(_raster(d), threshold) else "blank"
            status.append(s)
            heights.append(h)
            widths.append(w)
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("lot"), pa.array(status, pa.string()),
             pa.array(heights, pa.int32()), pa.array(widths, pa.int32())],
            names=["path", "lot", "status", "height", "width"],
        )


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def pixel_job(images: DataFrame, mode: str, keys: list[str] = ("path", "lot", "image_id"),
              threshold: int = spec.FOREGROUND_THRESHOLD, size: int = spec.TARGET_SIZE, spread_rows: bool = True) -> DataFrame:
    """Runs one pixel step over catalog rows carrying ``content``.

    mode: 'decode' (RGB raster), 'box' (x0, y0, x1, y1), 'crop', 'resize',
    'segment' (crop then resize), 'compact' (crop, then resize only what is
    larger than the result), 'tensor' (segment, then channel-first
    floats in 0..1; files that do not decode give no row) or 'normalized'
    (tensor standardised per channel with the fixed means and deviations).
    ``spread_rows`` deals the files to all tasks first.
    """
    keys = list(keys)
    source = images.select(*keys, "content")
    source = spread(source) if spread_rows else source
    fields = _key_fields(source, keys)
    if mode == "box":
        fields += [T.StructField(n, T.IntegerType()) for n in ("x0", "y0", "x1", "y1")]
    elif mode in ("tensor", "normalized"):
        fields += [T.StructField("features", T.ArrayType(T.FloatType()))]
    elif mode in ("decode", "crop", "resize", "segment", "compact"):
        fields += [T.StructField("image", IMAGE_TYPE)]
    else:
        raise ValueError(f"unknown pixel mode {mode!r}")
    if mode == "normalized":
        fn = partial(_process, "tensor", threshold, size, norm=(spec.NORMALIZE_MEAN, spec.NORMALIZE_STD))
    else:
        fn = partial(_process, mode, threshold, size)
    return source.mapInArrow(fn, T.StructType(fields))


def image_health(files: DataFrame, threshold: int = spec.FOREGROUND_THRESHOLD) -> DataFrame:
    """Status of every file: not_png, empty, undecodable, blank or ok, with decoded size."""
    schema = T.StructType([
        files.schema["path"], files.schema["lot"], T.StructField("status", T.StringType()),
        T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    ])
    return spread(files.select("path", "lot", "length", "content")).mapInArrow(partial(_health, threshold), schema)


def normalize_tensors(tensors: DataFrame, mean=spec.NORMALIZE_MEAN, std=spec.NORMALIZE_STD,
                      plane: int = spec.TARGET_SIZE * spec.TARGET_SIZE) -> DataFrame:
    """Per-channel (x - mean) / std, computed in the JVM with a higher-order function."""
    means = F.array(*[F.lit(float(m)) for m in mean])
    stds = F.array(*[F.lit(float(s)) for s in std])

    def norm(x, i):
        c = (i / plane).cast("int")
        return ((x.cast("double") - means[c]) / stds[c]).cast("float")

    return tensors.withColumn("features", F.transform("features", norm))


def _encode_batch(batches):
    for batch in batches:
        images = batch.column("image").to_pylist()
        payload = [png.encode(i["height"], i["width"], i["data"]) for i in images]
        yield pa.RecordBatch.from_arrays([batch.column("rel_path"), pa.array(payload, pa.binary())],
                                         names=["rel_path", "payload"])


def png_names(images: DataFrame) -> DataFrame:
    """Every non-null image with its file name in an export, rel_path = lot/filename."""
    return images.where(F.col("image").isNotNull()).select(
        F.concat_ws("/", "lot", paths.basename(F.col("path"))).alias("rel_path"), "image")


def png_records(images: DataFrame) -> DataFrame:
    """(rel_path = lot/filename, payload = PNG bytes) for every non-null image."""
    schema = T.StructType([T.StructField("rel_path", T.StringType()), T.StructField("payload", T.BinaryType())])
    return png_names(images).mapInArrow(_encode_batch, schema)
