"""Training-data operators: de-duplication, classifiers, archives, extraction, mixing and sharding."""
