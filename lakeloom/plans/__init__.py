"""Runnable jobs. Each public job takes ``(spark, base)`` where ``base`` is the
folder holding the platform's tables, plus keyword parameters, and returns a
DataFrame. Jobs that publish tables write below ``lakeloom.session.work_root``
(or an ``out`` folder given by the caller) and return what they published."""
