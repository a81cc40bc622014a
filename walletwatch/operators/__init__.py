"""DataFrame operators: analytics, cases, notices, alerts, customer totals and metrics."""
