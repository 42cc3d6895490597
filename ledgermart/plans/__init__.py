"""End-to-end pipelines that read the inputs, run every step and publish the outputs."""
