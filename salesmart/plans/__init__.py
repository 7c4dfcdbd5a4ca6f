"""End-to-end jobs: reports over a source folder, warehouse loads, extract and ELT cycles."""
