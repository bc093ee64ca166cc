"""postpulse: social-media engagement analytics on Spark.

Post events arrive on per-account topics and are archived as they are
delivered.  The library decodes the topic messages, computes engagement
rates per team over event-time windows (in batch and with Structured
Streaming), recomputes the same rates from the archive, reconciles the two
sides with per-window errors and MAE / RMSE / MAPE summaries, and reports on
delivery quality (lost, late, duplicated and undecodable posts).

Every operator is a ``DataFrame -> DataFrame`` transformation; I/O lives in
:mod:`postpulse.sources` and the named jobs in :mod:`postpulse.plans.jobs`.
"""

__version__ = "0.1.0"
