"""Structured Streaming forms of the stateful jobs.

* ``ledger``   - the store ledger over a stream of store events, with each
  store's cash and lots kept in Spark's state store;
* ``products`` - product-creation calls ingested as they arrive, numbered
  without gaps across micro-batches;
* ``changes``  - create, update and delete calls keeping the five chat
  tables current;
* ``batches``  - the exactly-once bookkeeping (attempt folders and progress
  records) shared by the ``foreachBatch`` jobs.
"""
