"""Output sinks: warehouse tables, the fact table and the run log."""
