import sys

from worklens.cli import main

sys.exit(main())
