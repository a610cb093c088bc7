"""The AS registry, which maps each AS number to its owner and research network flag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, struct, when

from flowloom.functions import names
from flowloom.operators.lookup import LookupTable
from flowloom.operators.ranking import top_n_per_group
from flowloom.schemas import AS_PAIR, REGISTRY_LINES
from flowloom.settings import RESEARCH_KEYWORDS


def resolve_registry_lines(
    public_lines: DataFrame, private_lines: DataFrame | None = None
) -> DataFrame:
    """Deduplicate lines by AS number, preferring private over public, then the highest line number.

    Returns `as_number`, `raw_name`, `country_code` and `note` (the manually assigned research
    flag), all taken from the same line.
    """
    lines = public_lines.select(*REGISTRY_LINES.names, lit(False).alias("is_private"))
    if private_lines is not None:
        lines = lines.union(private_lines.select(*REGISTRY_LINES.names, lit(True)))
    return top_n_per_group(
        lines, 1, [desc("is_private"), desc("line_no")], by=["as_number"]
    ).select(
        "as_number",
        names.name_or_placeholder(col("as_name")).alias("raw_name"),
        nullif(col("country_code"), lit("")).alias("country_code"),
        col("research_flag").alias("note"),
    )


def build_registry(
    public_lines: DataFrame,
    private_lines: DataFrame | None = None,
    keywords: Sequence[str] = RESEARCH_KEYWORDS,
) -> DataFrame:
    """Return each AS number with its cleaned name, country, research flag and institution label.

    The flag is derived from the raw name because a handle such as `BIGLAB-AS` may contain the only
    matching keyword.
    """
    as_name = names.strip_handle(col("raw_name"))
    return resolve_registry_lines(public_lines, private_lines).select(
        "as_number",
        as_name.alias("as_name"),
        "country_code",
        names.research_flag(col("raw_name"), keywords).alias("research_flag"),
        names.institution_label(col("country_code"), as_name).alias("label"),
    )


def registry_changes(current_entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each correction's upsert action, with the old and new label and research flag."""
    entry = struct("as_name", "country_code", "research_flag", "label")
    joined_df = corrections.select("as_number", entry.alias("new")).join(
        current_entries.select("as_number", entry.alias("old")), "as_number", "left"
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old").eqNullSafe(col("new")), "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(
        "as_number",
        action.alias("action"),
        col("old.label").alias("old_label"),
        col("old.research_flag").alias("old_flag"),
        col("new.label").alias("new_label"),
        col("new.research_flag").alias("new_flag"),
    )


@dataclass(frozen=True)
class Registry:
    """An AS lookup for enriching any DataFrame that has `sas` and `das` columns.

    Sender enrichment adds `src` (the label), `src_name`, `src_country` and `src_research`;
    receiver enrichment adds the equivalent `dst` columns. Rows with an unregistered endpoint are
    dropped unless `how` is "left".
    """

    lookup: LookupTable

    @classmethod
    def build(
        cls,
        public_lines: DataFrame,
        private_lines: DataFrame | None = None,
        keywords: Sequence[str] = RESEARCH_KEYWORDS,
    ) -> Registry:
        return cls(
            LookupTable.of(build_registry(public_lines, private_lines, keywords))
        )

    @classmethod
    def of_stored(cls, entries: DataFrame) -> Registry:
        return cls(LookupTable.of_stored(entries))

    @property
    def entries(self) -> DataFrame:
        return self.lookup.rows

    def where(self, condition: Column) -> Registry:
        return Registry(self.lookup.subset(lambda entries: entries.where(condition)))

    def keeping(self, *columns: str) -> Registry:
        """Select `as_number` and `columns`, which may make the registry small enough to broadcast."""
        return Registry(
            self.lookup.subset(lambda entries: entries.select("as_number", *columns))
        )

    def research_only(self) -> Registry:
        return self.where(col("research_flag") == "Y")

    def name_senders(self, traffic: DataFrame, how: str = "inner") -> DataFrame:
        return self._end("sas", "src").join_to(traffic, "sas", how)

    def name_receivers(self, traffic: DataFrame, how: str = "inner") -> DataFrame:
        return self._end("das", "dst").join_to(traffic, "das", how)

    def name_ends(self, traffic: DataFrame, how: str = "inner") -> DataFrame:
        return self.name_receivers(self.name_senders(traffic, how), how)

    def name_sums(
        self,
        traffic: DataFrame,
        by: Sequence[str] = (),
        counters: Sequence[str] = ("ibyt",),
        how: str = "inner",
        sum_first: bool = True,
    ) -> DataFrame:
        """Apply `name_ends` for callers that then sum `counters` grouped by `by` and the endpoints.

        A small registry is broadcast, so no shuffle is needed. Otherwise, traffic is pre-aggregated
        by AS pair to reduce the data shuffled for the joins. Pre-aggregation requires its own
        shuffle, so disable `sum_first` if it would barely reduce the row count.
        """
        if sum_first and not self.lookup.is_small:
            agg_exprs = [F.sum(name).alias(name) for name in counters]
            traffic = traffic.groupBy(*by, *AS_PAIR).agg(*agg_exprs)
        return self.name_ends(traffic.select(*by, *AS_PAIR, *counters), how)

    def _end(self, join_key: str, prefix: str) -> LookupTable:
        exprs_by_column = {
            "as_number": f"as_number AS {join_key}",
            "label": f"label AS {prefix}",
            "as_name": f"as_name AS {prefix}_name",
            "country_code": f"country_code AS {prefix}_country",
            "research_flag": f"research_flag = 'Y' AS {prefix}_research",
        }
        select_exprs = [
            expr
            for name, expr in exprs_by_column.items()
            if name in self.entries.columns
        ]
        return self.lookup.view(lambda entries: entries.selectExpr(*select_exprs))
