"""Jobs that read lakehouse layers, apply operators and write the results. All paths are passed as arguments."""
