"""coinpulse: Spark jobs for a crypto mock-trading game.

Three data sets feed the game's back office:

* landed game clickstream records, summarised into the published game reports;
* a topic of exchange tick messages, validated and merged into a keyed tick table;
* market-list snapshots, upserted into a market dimension table.

Every job is a lazy DataFrame plan (or a Structured Streaming query) so that
Catalyst prunes columns, pushes filters and plans shuffles for whatever scale
the input has.
"""

__version__ = "0.1.0"
