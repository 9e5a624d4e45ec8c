"""Restatements of the streaming queries: each must end equal to its batch counterpart."""

from modsift.plans.config_sql import GUILD_CONFIG_SQL
from modsift.plans.detection_sql import DETECT_MESSAGES_SQL, REPORT_INTAKE_SQL
from modsift.plans.feedback_sql import FEEDBACK_RECORDS_SQL

STREAM_DETECT_MESSAGES_SQL = DETECT_MESSAGES_SQL
STREAM_REPORT_INTAKE_SQL = REPORT_INTAKE_SQL
STREAM_FEEDBACK_RECORDS_SQL = FEEDBACK_RECORDS_SQL
STREAM_GUILD_CONFIG_SQL = GUILD_CONFIG_SQL
