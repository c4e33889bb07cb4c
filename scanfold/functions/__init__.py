"""Column expressions shared by the adapters: text clean-up, level mapping, URLs and JSON access."""
