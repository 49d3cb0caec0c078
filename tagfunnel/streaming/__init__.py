"""Structured Streaming jobs over landing folders of feed files."""

from tagfunnel.streaming.alerts import low_read_alerts
from tagfunnel.streaming.pipelines import (
    lead_state,
    stream_message_log,
    streaming_campaign_performance,
    streaming_hourly_reads,
    streaming_lead_state,
    streaming_message_dedup,
    streaming_read_rate,
    streaming_send_log_reconciliation,
)

__all__ = [
    "lead_state",
    "low_read_alerts",
    "stream_message_log", "streaming_campaign_performance", "streaming_hourly_reads",
    "streaming_lead_state", "streaming_message_dedup", "streaming_read_rate",
    "streaming_send_log_reconciliation",
]
