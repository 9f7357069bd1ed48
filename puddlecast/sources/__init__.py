"""Data sources and sinks: tables, stores, CSV archives, the rainfall service and static pages."""
