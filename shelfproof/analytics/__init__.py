"""Analytics on audit findings: rates, trends, work lists, root causes and rule-tuning metrics."""
