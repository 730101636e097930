"""ordermill: Spark jobs for a machine shop's orders, production routes and shop-floor logs.

Every public function builds a lazy DataFrame plan from Spark's own operators, so the
work is partitioned, shuffled and optimised by Spark on however many executors run it.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
