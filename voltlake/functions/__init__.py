"""Column expressions for power grid rules and formulas. All run natively in the JVM."""
