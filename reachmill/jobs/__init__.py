"""End-to-end jobs that read inputs, write outputs and can be restarted at any point."""
