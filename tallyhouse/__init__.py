"""tallyhouse: a Spark-native sales warehouse built from XML sales feeds.

Stage one shreds XML rosters and transaction batches (plus already-shredded
feed records) into four normalized tables with stable, gap-free keys.  Stage
two builds two fact tables, and stage three answers the analytical and report
queries.  Everything runs as DataFrame plans so Catalyst and adaptive query
execution choose the physical strategy.
"""

__all__ = ["config", "schemas"]
