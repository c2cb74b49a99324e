"""Structured Streaming versions of bill resolution, call cleaning and the refresh."""

from tidemark.streaming.sources import read_stream
from tidemark.streaming.bills import start_bill_resolution
from tidemark.streaming.calls import start_call_cleaning
from tidemark.streaming.shipments import start_shipment_refresh

__all__ = ["read_stream", "start_bill_resolution", "start_call_cleaning", "start_shipment_refresh"]
