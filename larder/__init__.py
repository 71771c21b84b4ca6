"""larder: an incremental food-delivery warehouse on Spark.

Raw feeds (a loyalty database, a document store of restaurants, users and
orders, and a paged delivery API) are staged as keyed envelopes, projected
into dimension and fact tables with stable surrogate ids and explicit reject
reasons, and summarised into a daily restaurant settlement and a monthly
courier payout ledger, all in exact decimal arithmetic.

Every transformation is a ``DataFrame -> DataFrame`` function; reads and
writes happen at the edges (``larder.sources`` and ``larder.operators.store``).
"""

__version__ = "0.1.0"
