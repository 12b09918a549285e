"""Blue-green table directories that keep the last committed data readable during an overwrite.

A fully overwritten table alternates between two directories. New data is written to the spare one,
which becomes live only when it gets a higher generation number after the write completes, so a
failed write leaves the live data unchanged. A table never overwritten uses only its base directory.
"""

from patchfirst.sinks.table import Table
from patchfirst.sources.files import Folder


class TablePaths:
    """A table's live and spare directory paths, relative to the lakehouse root."""

    def __init__(self, lakehouse: Folder, table: Table):
        self._lakehouse = lakehouse
        self._table = table
        generations = (
            lakehouse.read_text(f"{self._copy(slot)}/_generation") for slot in (0, 1)
        )
        self._generation = max(int(generation or 0) for generation in generations)

    def _copy(self, generation: int) -> str:
        return f"{self._table.subfolder}/copy-{generation % 2}"

    @property
    def live(self) -> str:
        return (
            self._copy(self._generation) if self._generation else self._table.subfolder
        )

    @property
    def spare(self) -> str:
        return self._copy(self._generation + 1)

    def switch(self) -> None:
        """Promote the spare directory to live."""
        self._lakehouse.write_text(
            f"{self.spare}/_generation", str(self._generation + 1)
        )
        self._generation += 1


def read_marker(lakehouse: Folder, table: Table) -> str | None:
    """Read the table's job marker. It is stored with the live data, so it cannot outlive it."""
    return lakehouse.read_text(f"{TablePaths(lakehouse, table).live}/_mark")


def write_marker(lakehouse: Folder, table: Table, marker: str) -> None:
    lakehouse.write_text(f"{TablePaths(lakehouse, table).live}/_mark", marker)
