import sys

from martflow.cli import main

sys.exit(main())
