"""Column expressions. Those in `markup` and the English stemmer run in Python workers, the rest in the JVM."""
