"""Materialized pipeline stages that track their dependencies to avoid mixing stale and fresh data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelwise.sources.workspace import Workspace


@dataclass(frozen=True)
class Stage:
    """The table ``name``, computed by ``build`` from upstream stages and named inputs or stores.

    Source states and build settings are recorded in the table metadata.
    """

    name: str
    sources: tuple["Stage | str", ...]
    build: Callable[..., DataFrame]

    def read(self, ws: Workspace) -> DataFrame:
        """Read the table, first building it with its last-used settings if missing or stale."""
        table = ws.table(self.name)
        with ws.lock(self):
            if not self.is_current(ws):
                self.store(ws, **table.current().note.get("settings", {}))
            return table.published()

    def store(self, ws: Workspace, **settings: object) -> DataFrame:
        """Rebuild the table after refreshing any missing or stale upstream stages."""
        if refresh_actions := [
            stage.read for stage in self._earlier() if not stage.is_current(ws)
        ]:
            ws.side_by_side(*refresh_actions)
        source_states = self._source_states(ws)
        df = self.build(ws, **settings)
        return ws.table(self.name).replace(df, sources=source_states, settings=settings)

    def is_current(self, ws: Workspace) -> bool:
        recorded_states = ws.table(self.name).current().note.get("sources")
        if recorded_states is None or recorded_states != self._source_states(ws):
            return False
        return all(stage.is_current(ws) for stage in self._earlier())

    def _earlier(self) -> list["Stage"]:
        return [source for source in self.sources if isinstance(source, Stage)]

    def _source_states(self, ws: Workspace) -> dict[str, object]:
        input_states = {
            name: ws.state(name) for name in self.sources if isinstance(name, str)
        }
        stage_states = {
            stage.name: ws.table(stage.name).current().base for stage in self._earlier()
        }
        return input_states | stage_states


def stage(
    name: str, *sources: Stage | str
) -> Callable[[Callable[..., DataFrame]], Stage]:
    """Return a decorator that wraps a ``build(ws, **settings)`` function in a :class:`Stage`."""
    return lambda build: Stage(name, sources, build)
