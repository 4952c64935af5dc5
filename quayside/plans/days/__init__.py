"""Jobs that maintain date-partitioned sales and debts tables and audit the effects of overlapping exports."""
