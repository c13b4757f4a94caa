"""Declared schemas and readers of the survey tables.

Tables are read with their declared schema rather than an inferred one, so a
file with a drifting type fails at the scan instead of deep inside a merge.
Timestamps are TIMESTAMP_NTZ: the archive stores wall-clock times without a
zone, and the session time zone must not shift them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pointmend import config

_S, _I, _L, _TS, _D, _B = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.TimestampNTZType(),
    T.DoubleType(),
    T.BinaryType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


BASES_SCHEMA = _schema(
    ("row_id", _L), ("objectid", _I), ("globalid", _S), ("projeto", _S), ("nome_ponto", _S),
    ("local_ponto", _S), ("tipo_ponto", _S), ("cadastrador", _S), ("created_date", _TS),
    ("created_user", _S), ("last_edited_date", _TS), ("last_edited_user", _S),
    ("gdb_from_date", _TS), ("gdb_to_date", _TS),
)
OCUPACOES_SCHEMA = _schema(
    ("row_id", _L), ("objectid", _I), ("globalid", _S), ("parentglobalid", _S),
    ("data_ocupacao", _TS), ("metodo", _S), ("equipamento", _S), ("altura_antena", _D),
    ("observacao", _S), ("created_date", _TS), ("created_user", _S),
    ("gdb_from_date", _TS), ("gdb_to_date", _TS),
)
PHOTO_SCHEMA = _schema(
    ("objectid", _I), ("globalid", _S), ("parentglobalid", _S), ("legenda", _S),
    ("created_date", _TS), ("created_user", _S), ("gdb_from_date", _TS), ("gdb_to_date", _TS),
)
ATTACHMENTS_SCHEMA = _schema(
    ("attachmentid", _L), ("globalid", _S), ("rel_globalid", _S), ("content_type", _S),
    ("att_name", _S), ("data_size", _I), ("data", _B),
)
RULES_SCHEMA = _schema(
    ("rule_id", _L), ("projetos", T.ArrayType(_S, True)), ("pontos", T.ArrayType(_S, True)),
    ("projeto_correto", _S), ("ponto_correto", _S),
)
MERGE_LOG_SCHEMA = _schema(
    ("log_id", _L), ("merged_at", _TS), ("merged_by", _S), ("rule_id", _L), ("survivor_globalid", _S),
    ("loser_globalid", _S), ("loser_projeto", _S), ("loser_nome_ponto", _S), ("loser_created_date", _TS),
    ("loser_cadastrador", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "bases": BASES_SCHEMA,
    "ocupacoes": OCUPACOES_SCHEMA,
    **{t: PHOTO_SCHEMA for t in config.PHOTO_TABLES},
    "attachments": ATTACHMENTS_SCHEMA,
    config.RULES_TABLE: RULES_SCHEMA,
    config.LOG_TABLE: MERGE_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class SurveyTables:
    """The survey tables, all versions. ``photos`` maps kind -> DataFrame."""

    bases: DataFrame
    ocupacoes: DataFrame
    photos: dict[str, DataFrame] = field(default_factory=dict)
    attachments: DataFrame | None = None

    def replace(self, **changes) -> "SurveyTables":
        values = {
            "bases": self.bases,
            "ocupacoes": self.ocupacoes,
            "photos": self.photos,
            "attachments": self.attachments,
        }
        values.update(changes)
        return SurveyTables(**values)


def load_tables(spark: SparkSession, folder: str) -> SurveyTables:
    """Read bases, ocupacoes, the four photo tables and attachments from ``folder``."""
    return SurveyTables(
        bases=read_table(spark, folder, "bases"),
        ocupacoes=read_table(spark, folder, "ocupacoes"),
        photos={k: read_table(spark, folder, f"foto_{k}") for k in config.PHOTO_KINDS},
        attachments=read_table(spark, folder, "attachments"),
    )


def load_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, config.RULES_TABLE)
