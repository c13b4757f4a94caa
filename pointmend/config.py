"""Names and constants shared by every operator."""

from __future__ import annotations

# The end-of-validity sentinel of the current version of an archive row.
# A row is current when its gdb_to_date falls on this date.
CURRENT_DATE_TEXT = "9999-12-31"
CURRENT_SENTINEL_TEXT = "9999-12-31 23:59:59"

# The four photo tables, in the order used to break ties between them.
PHOTO_KINDS = ("pano", "bolha", "altura", "croqui")
PHOTO_TABLES = tuple(f"foto_{k}" for k in PHOTO_KINDS)

SURVEY_TABLES = ("bases", "ocupacoes", *PHOTO_TABLES, "attachments")
RULES_TABLE = "merge_rules"
LOG_TABLE = "merge_log"

# Change time used by the versioned (history-keeping) merge when none is given.
DEFAULT_CHANGE_TIME = "2030-01-01 00:00:00"

# Preview actions, as the operators of the survey team read them.
ACTION_KEEP = "MANTER ESTA BASE"
ACTION_EXACT_NO_VISIT = "ERRO: BASE DUPLICADA SEM OCUPACAO"
ACTION_EXACT_CONVERT = "CONVERTER ESTA BASE EM OCUPACAO DA BASE MAIS ANTIGA"
ACTION_ALIAS_COPY = "REMOVER REGISTRO FISICO REPETIDO"
ACTION_ALIAS_NO_VISIT = "ERRO: BASE SEM OCUPACAO"
ACTION_ALIAS_CONVERT = "CONVERTER EM OCUPACAO DA BASE MANTIDA"

# Fallback texts of the converted-point lists when no point was converted.
NO_LOSER_ALIAS_TEXT = "Nenhuma outra base precisou ser convertida."
NO_LOSER_PATTERN_TEXT = "Nenhuma."
