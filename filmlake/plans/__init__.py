"""Jobs that read dumps from a folder and compose the operators."""
