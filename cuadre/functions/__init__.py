"""Column expressions: parsing, money, dates and business rules. All of them run inside the JVM."""
