"""Column builders: pure ``Column -> Column`` expressions that stay in the JVM."""
