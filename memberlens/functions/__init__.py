"""Column-expression builders: tag predicates, date parsing and text words."""
