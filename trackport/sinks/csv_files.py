"""CSV sinks that produce exactly named files.

Lines are encoded with Spark expressions (quoting, NULL and empty-text rules).
Every row of a file is routed to one task by a shuffle on the file name and
sorted there. A header row is part of the data, which gives header-only files
for empty windows without any driver-side writing.

Sparse keys give very many small files. On a mounted file system each task
writes its files under their names itself: Hadoop's local file system would start
several ``chmod`` processes for each one. On any other file system Spark's text
writer makes a folder with one part file per name, and the Spark driver then only
renames these into place.
"""

from __future__ import annotations

import os
import uuid
import zlib
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackport.sinks.fs import FileStore

RENAME_THREADS = 16

# A field is quoted when it holds a comma, a double quote, CR or LF.
CSV_SPECIAL = ',"\r\n'


def csv_line(values: Sequence[Column], empty_as_null: bool = False) -> Column:
    """The values as one CSV line: NULL empty; empty text '""' (or empty with ``empty_as_null``); special text quoted.

    Values keep their spaces. The writer also quotes a first value that starts with its
    comment mark; the mark is a double quote, as such a value is quoted anyway.
    """
    fields = F.struct(*[value.cast("string").alias(f"c{i}") for i, value in enumerate(values)])
    return F.to_csv(fields, {
        "escape": '"', "comment": '"', "nullValue": "", "emptyValue": "" if empty_as_null else '""', "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})


def header_line(labels: Sequence[str]) -> str:
    """The header as text, quoted by the same rules as the data."""
    def q(label: str) -> str:
        if label == "" or any(ch in label for ch in CSV_SPECIAL):
            return '"' + label.replace('"', '""') + '"'
        return label
    return ",".join(q(label) for label in labels)


def write_named_files(lines: DataFrame, out_dir: str, order: Sequence[Column],
                      line_sep: str = "\n", aside: str | None = None) -> None:
    """Write ``lines`` (columns ``file_name``, ``line`` and the ``order`` inputs) as one file per name.

    Rows of a file appear in ``order``. Existing files of the same names are
    replaced, so a rerun after a stop rewrites every file of the run; with
    ``aside``, an existing folder, they are moved there first.
    """
    fs = FileStore(lines.sparkSession, out_dir)
    fs.mkdirs(out_dir)
    staging = f"{out_dir.rstrip('/')}/_trackport_staging_{uuid.uuid4().hex}"
    ordered = (lines.repartition(F.col("file_name"))
               .sortWithinPartitions(F.col("file_name"), *order).select("file_name", "line"))
    local = [fs.local_path(path) if path else None for path in (out_dir, staging, aside)]
    if local[0]:
        fs.mkdirs(staging)
        write = _file_writer(*local, line_sep.encode())
        (ordered.withColumn("line", F.col("line").cast("binary")).mapInArrow(write, "file_name string")
         .write.format("noop").mode("overwrite").save())
    else:
        ordered.write.partitionBy("file_name").option("lineSep", line_sep).text(staging)
        _place_part_files(fs, staging, out_dir, aside)
    fs.remove_own_folder(staging)


def _file_writer(out_dir: str, staging: str, aside: str | None, line_sep: bytes
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's step that writes its lines, which come file by file, and passes nothing on.

    A file is written in ``staging`` and moved to its name when it is whole, so a
    task that is repeated or runs twice leaves whole files only.
    """
    def place(part: str, name: str) -> None:
        target, sums = f"{out_dir}/{name}", f"{out_dir}/.{name}.crc"
        # An old version is moved once: what a repeated task finds may be its own file.
        if aside and os.path.exists(target) and not os.path.exists(f"{aside}/{name}"):
            if os.path.exists(sums):
                os.replace(sums, f"{aside}/.{name}.crc")
            os.replace(target, f"{aside}/{name}")
        if os.path.exists(sums):  # Hadoop's checksums of the old version, which readers would compare
            with open(part, "rb") as file, open(f"{part}.crc", "wb") as out:
                out.write(b"crc\0" + (512).to_bytes(4, "big"))
                while block := file.read(512):
                    out.write(zlib.crc32(block).to_bytes(4, "big"))
            os.replace(f"{part}.crc", sums)
        os.replace(part, target)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name, file = f"{staging}/{uuid.uuid4().hex}", None, None
        for batch in batches:
            runs, start = pc.run_end_encode(batch["file_name"]), 0
            for found, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if found != name:
                    if file:
                        file.close()
                        place(part, name)
                    name, file = found, open(part, "wb")
                file.writelines(line + line_sep for line in batch["line"].slice(start, end - start).to_pylist())
                start = end
        if file:
            file.close()
            place(part, name)
        yield from ()

    return write


def _place_part_files(fs: FileStore, staging: str, out_dir: str, aside: str | None) -> None:
    """Move the one part file of each ``file_name=`` folder in ``staging`` to its name in ``out_dir``."""
    def place(folder: str) -> None:
        leaf = folder.rstrip("/").rsplit("/", 1)[-1]
        if not leaf.startswith("file_name="):
            return
        name = unquote(leaf[len("file_name="):])
        parts = [p for p in fs.list(folder) if p.rsplit("/", 1)[-1].startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
        target = f"{out_dir.rstrip('/')}/{name}"
        if aside and fs.exists(target):
            fs.replace(target, f"{aside}/{name}")
        fs.replace(parts[0], target)

    # Renames are metadata calls; many files (sparse keys give many empty
    # windows) are placed by a pool of threads on the Spark driver.
    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        list(pool.map(place, fs.list(staging)))


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write a small result (one row per table, say) as one CSV file with a header line.

    NULL is an empty field. Only for results whose size does not grow with the
    data, since the rows are brought to one task.
    """
    spark = df.sparkSession
    fs = FileStore(spark, path)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_trackport_staging_{uuid.uuid4().hex}"
    df.coalesce(1).write.option("header", True).csv(staging)
    parts = [p for p in fs.list(staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    fs.replace(parts[0], path)
    fs.remove_own_folder(staging)
    return path
