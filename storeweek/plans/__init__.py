"""Warehouse dataflows: staging, marts, history replay, reports and builds."""
