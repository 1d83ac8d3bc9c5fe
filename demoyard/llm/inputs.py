"""Readers for corpus tables and vocabulary files."""

import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from demoyard.errors import InvalidSpec
from demoyard.sources.filesystem import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidSpec(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return f"{tokenizer_dir}/{file_name}"


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file via Spark if the path has a URI scheme, else from the local filesystem."""
    if urlparse(path).scheme:
        return bytes(
            spark.read.format("binaryFile").load(escape_glob(path)).first()["content"]
        )
    return Path(path).read_bytes()
