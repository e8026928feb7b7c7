"""Tables maintained incrementally from streams of tap files.

Taps can arrive weeks late and some clocks are years off, so no watermark could bound the state
without dropping rows. Instead, each micro-batch appends its changes to the stored table and looks
up only the cards or gates and the days it affects. Only small aggregate tables are rewritten, by
weekly or monthly partition. Compaction merges the appended rows.
"""

from farelake.streaming.alerts import TERMINAL_ALERTS
from farelake.streaming.cards import CARD_BALANCES, CARD_SESSIONS
from farelake.streaming.counts import CORRIDOR_HOURLY, SHELTER_LOAD
from farelake.streaming.layers import BRONZE_INGEST, CARD_TYPE_TOTALS, SILVER_UPSERT
from farelake.streaming.transfers import BUS_TO_SHELTER_TRANSFERS

LIVE_TABLES = {
    "bronze": BRONZE_INGEST,
    "silver": SILVER_UPSERT,
    "card-type-report": CARD_TYPE_TOTALS,
    "corridor-hourly": CORRIDOR_HOURLY,
    "shelter-load": SHELTER_LOAD,
    "card-sessions": CARD_SESSIONS,
    "card-balances": CARD_BALANCES,
    "transfers": BUS_TO_SHELTER_TRANSFERS,
    "terminal-alerts": TERMINAL_ALERTS,
}
