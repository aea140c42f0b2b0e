"""The daily load and the fraud rules driven by file streams."""
