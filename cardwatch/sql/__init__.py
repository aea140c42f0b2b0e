"""DuckDB SQL stating what the jobs return."""
