"""The ``patchfirst`` CLI: run jobs, inspect a lakehouse and execute named queries."""
