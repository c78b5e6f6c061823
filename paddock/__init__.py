"""paddock: a Spark-native batch pipeline for motor-racing results.

Raw feeds (circuits, races, constructors, drivers, results, pit stops, lap times,
qualifying) arrive as dated deliveries. The library cleans them into a processed
layer with lineage columns, keeps keyed tables current with partition-scoped
upserts, derives presentation tables (race results, standings, scored top-ten
finishes) and answers dominance and race-analysis questions, all as DataFrame
plans that Catalyst optimises and executors run in parallel.
"""

__all__ = ["feeds", "session"]
