"""The layers of the warehouse: bronze, silver, the quality gate, gold, analytical queries and reports."""
