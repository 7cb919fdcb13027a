"""Streaming maintenance of the sales fact, monthly trend and order ticker."""

from rupeelens.streaming.orders import (
    OrderStreamOutputs,
    arriving_rows,
    fact_table,
    run_order_streams,
    ticker_table,
    trend_table,
)

__all__ = [
    "OrderStreamOutputs",
    "arriving_rows",
    "fact_table",
    "run_order_streams",
    "ticker_table",
    "trend_table",
]
