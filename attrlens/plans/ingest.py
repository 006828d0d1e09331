"""Building an image root's tables from raw folders.

Teams that keep images, annotations, sidecars and code maps as plain files
run this job once per delivery; every query of the library then reads the
tables it wrote.  Each table is written by one Spark job straight from the
folders, so file contents never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from attrlens.sources import folders, tables


def ingest_folders(spark: SparkSession, raw_root: str, out: str, data: str = "data", truth: str = "truth",
                   code_maps: str = "code_maps", recursive: bool = True) -> dict[str, int]:
    """Writes image_files, annotation_files, sidecar_files and code_map_files under ``out``.

    ``raw_root`` holds ``data/<lot>/...`` (images and annotation CSVs),
    ``truth/<lot>/<stem>.csv`` sidecars and a code-map folder; the folder
    names can be changed.  A missing truth folder gives an empty sidecar
    table.  Returns the row count of each table written.
    """
    base = raw_root.rstrip("/")
    frames = {
        "image_files": folders.scan_images(spark, f"{base}/{data}", recursive=recursive),
        "annotation_files": folders.scan_annotations(spark, f"{base}/{data}", recursive=recursive),
        "code_map_files": folders.scan_code_maps(spark, f"{base}/{code_maps}"),
    }
    try:
        frames["sidecar_files"] = folders.scan_sidecars(spark, f"{base}/{truth}")
    except FileNotFoundError:
        frames["sidecar_files"] = spark.createDataFrame([], "path string, body string")
    counts = {}
    for name, df in frames.items():
        target = tables.table_path(out, name)
        df.write.mode("overwrite").parquet(target)
        counts[name] = spark.read.parquet(target).count()
    return counts
