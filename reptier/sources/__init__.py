"""Readers and writers: warehouse tables, stored rank/KPI tables, JSON exports."""
