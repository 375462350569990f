"""Jobs: each reads the named tables of a dataset folder and returns its result.

Every job is ``job(spark, folder) -> DataFrame`` over whole tables; jobs that keep
state (models, table versions, recipes) write below the session's shared folder
(see :func:`tessera.session.job_dir`).
"""
