"""Where a refresh keeps its tables, checkpoints and state under one root."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Folders of one pipeline deployment, all under ``root`` (a shared folder)."""

    root: str

    def checkpoint(self, layer: str, table: str) -> str:
        return f"{self.root}/checkpoints/{layer}_{table}"

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def staging(self, entity: str) -> str:
        """Parsed rows of the CSV files of one micro-batch; the next one replaces them."""
        return f"{self.root}/staging/{entity}"

    def candidates(self, layer: str, table: str) -> str:
        """Rows of a silver or gold table before its rules; the next batch or version replaces them."""
        return f"{self.root}/staging/{layer}_{table}"

    def archive_log(self, entity: str) -> str:
        """Log of the steps of landing and archiving."""
        return f"{self.root}/archived/{entity}_log"

    def archive_lists(self, entity: str) -> str:
        """The files of every archived batch, as they waited in the landing folder."""
        return f"{self.root}/archived/{entity}_lists"

    def archived(self, entity: str) -> str:
        return f"{self.root}/archived/{entity}"

    def schema(self, entity: str) -> str:
        return f"{self.root}/schemas/{entity}"

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    def observed_types(self, entity: str) -> str:
        return f"{self.root}/types/{entity}"

    def history(self, entity: str) -> str:
        return f"{self.root}/history/{entity}"

    def monitor(self) -> str:
        return f"{self.root}/monitor"

    def table(self, layer: str, entity: str) -> str:
        """Folder of a table of the layers bronze or silver."""
        return {"bronze": self.bronze, "silver": self.silver}[layer](entity)

    def file_lists(self, layer: str, entity: str) -> str:
        """Log of the lists of merged data files."""
        return f"{self.root}/compacted/{layer}_{entity}"

    def seen_keys(self, entity: str) -> str:
        return f"{self.root}/state/{entity}_keys"

    def taken(self, entity: str) -> str:
        """Log of the micro-batches whose silver rows and keys are complete."""
        return f"{self.root}/state/{entity}_batches"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def metrics(self) -> str:
        return f"{self.root}/metrics"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"


def batch_dir(table_dir: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; a replay overwrites it."""
    return f"{table_dir}/batch_{batch_id:010d}"
