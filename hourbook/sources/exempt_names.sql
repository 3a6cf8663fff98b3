SELECT logger FROM exempt_loggers
