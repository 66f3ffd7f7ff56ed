"""General DataFrame operators the retail model is built from."""
