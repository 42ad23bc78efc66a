"""Column expressions for periods and dates, measures, labels and strictly typed JSON access."""
