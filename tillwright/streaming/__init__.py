"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

No job uses a watermark, because rows can arrive weeks late and none may be dropped. Each
micro-batch is committed atomically with its batch ID, so a stream that is stopped at any point
resumes without losing or duplicating rows.

Jobs that join static tables apply the batch operators to each micro-batch. This lets them
aggregate before joining and use adaptive query execution, which a stateful query would disable.
Unless ``star`` is provided, they reload the warehouse's star schema for each micro-batch.

Jobs that need no other table keep their state in Spark's state store, so the cost of a micro-batch
depends only on its own size.
"""
