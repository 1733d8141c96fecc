"""Online recall: the micro-batch handler for live play messages."""

from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelwise.operators import recall
from reelwise.operators.groups import FanOutJoin, collect_keys_if_few
from reelwise.operators.links import linked_pairs
from reelwise.session import run_concurrently
from reelwise.sources.scratch import materialized
from reelwise.sources.workspace import Workspace
from reelwise.streaming.messages import (
    add_up_hot,
    count_plays,
    parse_messages,
    score_qualifying_plays,
)
from reelwise.streaming.sinks import IncrementalTable, AppendCompactor

STRATEGY = "online"


class OnlineRecall:
    """Recommend similar items for qualifying plays, without repeats, and count hot items.

    Each batch reads the latest item catalog and both stores, so it sees the recommendations from
    earlier batches and anything that batch jobs have written in the meantime. A small batch
    reads only the history for its users and the similarity links for its items.
    """

    name = "online_recall"

    def __init__(self, ws: Workspace):
        self._ws = ws
        self._similar_store = ws.cells("similar_cells")
        self._recall_store = ws.cells("recall_cells")
        self._own_lists = AppendCompactor(self._recall_store)
        self._links_copy = ExitStack()
        self._links_version = None
        self.plays = IncrementalTable(ws, "online_plays")
        self.hot_items = IncrementalTable(ws, "online_hot_items")
        self.offers = IncrementalTable(ws, "online_offers")
        self.rejected = IncrementalTable(ws, "quarantine/online_recall")

    def __call__(self, messages: DataFrame, write_id: str) -> None:
        events, rejected = parse_messages(messages)
        qualifying_plays = score_qualifying_plays(events, self._ws.items())
        play_counts, links, _ = run_concurrently(
            self._ws.spark,
            lambda: self.plays.add(
                count_plays(qualifying_plays, "sn", "item_id"), write_id
            ),
            self._current_links,
            self._recall_store.take_in_dump,
        )
        run_concurrently(
            self._ws.spark,
            lambda: self._offer(play_counts.drop("hot_count"), links, write_id),
            lambda: self.hot_items.add(add_up_hot(play_counts.drop("sn")), write_id),
            lambda: self.rejected.add(rejected, write_id),
        )

    def _current_links(self) -> FanOutJoin:
        """Return the links sorted by item, rematerializing them only when their store changes."""
        version = self._similar_store.current()
        if version != self._links_version:
            self._links_copy.close()
            pairs = linked_pairs(self._similar_store.read(version)).orderBy(
                "item_id", "similar_id"
            )
            self._links = recall.prepare_links(
                self._links_copy.enter_context(materialized(pairs))
            )
            self._links_version = version
        return self._links

    def _offer(self, plays: DataFrame, links: FanOutJoin, write_id: str) -> None:
        """Write recommendations idempotently, with the recall store as the source of truth."""
        cells = self._recall_store.written(write_id) or self._publish(
            plays, links, write_id
        )
        recommendations = recall.explode_item_lists(cells, [STRATEGY])
        self.offers.add(
            recommendations.select("sn", "item_id", col("family").alias("strategy")),
            write_id,
        )
        self._own_lists.note(write_id)

    def _publish(self, plays: DataFrame, links: FanOutJoin, write_id: str) -> DataFrame:
        store = self._recall_store
        with store.lease():
            item_keys, user_cells = run_concurrently(
                self._ws.spark,
                lambda: collect_keys_if_few(plays.select("item_id")),
                lambda: store.look_up(plays.select("sn")),
            )
            if item_keys is not None:
                # This filter drops no plays, but Spark pushes it through the join to the links scan.
                plays = plays.filter(
                    col("item_id").isin([item_id for (item_id,) in item_keys])
                )
            candidates = recall.linked_items(plays, links, few=item_keys is not None)
            recommendations = recall.exclude_previously_recommended(
                candidates, user_cells
            ).persist()
            try:
                # Write the recall lists and their history in one commit to keep them consistent.
                cells = recall.build_list_cells(
                    recommendations, [STRATEGY, recall.HISTORY_FAMILY]
                )
                return store.add_versions(cells, datetime.now(UTC), write_id)
            finally:
                recommendations.unpersist()
