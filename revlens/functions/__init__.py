"""Column expressions: text, labels, splits and tags. All run JVM-side."""
