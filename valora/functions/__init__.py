"""Column expressions (JVM-side, codegen-friendly) used by every job."""
