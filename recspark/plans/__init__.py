"""Jobs of (session, tables folder), one module per area.

* ``news``: ratings and profiles straight from the raw action log, keyed by raw keys.
* ``lists``: dictionaries, target list, film ratings and titles, key cardinality.
* ``build``: the id-encoded preprocessing job with its quarantine, line files and profile.
* ``factors``: scoring, recommendation and similarity with a saved factor model.
* ``holdout``: held-out prediction and ranking metrics of the saved model.
* ``als``: fitting ALS on news or film ratings, and the jobs built on a fit.
* ``ingest``: the clean partitioned log and day-by-day rating upserts.
* ``streams``: the streaming jobs run over the stored log.

Every job returns a DataFrame; jobs that write put their files in a new
folder under the shared ``spark.checkpoint.dir``.
"""
